"""Tests for the corpus operators. All texts and credentials are synthetic."""
