"""DataFrame -> DataFrame building blocks shared by the jobs.  None of them triggers an action."""
