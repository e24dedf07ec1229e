"""Stage plans: compose the operators into the market pipeline and its named jobs."""
