"""DataFrame-to-DataFrame operators that the jobs in ``tripgrid.plans`` compose."""
