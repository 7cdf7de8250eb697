"""Publishing jobs: aggregate, validate, report, load, and record the run."""
