"""Batch jobs that read validated inputs, run plans and publish tables to an output folder.

Rerunning a job overwrites its outputs. If it is interrupted, the previous outputs remain readable.
"""
