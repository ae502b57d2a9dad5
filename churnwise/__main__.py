"""``python -m churnwise <job> ...``: run one of the end-to-end jobs."""

from churnwise.plans.jobs import main

main()
