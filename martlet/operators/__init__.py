"""DataFrame operators: order facts, the customer feature table, reports,
audits and analyses. Each takes DataFrames and returns a lazy DataFrame."""
