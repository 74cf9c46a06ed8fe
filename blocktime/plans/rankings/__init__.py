"""The six standard rankings, published as CSV reports, serving tables and top-ten lists."""
