"""Runnable analyses: each function takes a session and the folder holding
the three tables and returns a lazily evaluated DataFrame; the ``*_job``
modules are end-to-end jobs that also write their outputs."""
