"""Star-schema building blocks for messy delimited and JSON sources, on Spark."""
