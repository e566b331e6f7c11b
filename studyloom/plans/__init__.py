"""Clinical derivations and reports, implemented as DataFrame transformations.

Arguments are named after the standard tables: ``dm`` demographics, ``ds`` disposition, ``ex``
exposure, ``vs`` vital signs and ``adae`` adverse events. ``subjects`` is any table with one row
per subject, such as demographics or the derived subject-level table.
"""
