"""Jobs: one function of (spark, root) per load table or report, with reference SQL beside it."""
