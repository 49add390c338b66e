"""Column -> Column builders. Everything here runs inside Spark's code generation,
except the HTML rate extraction, which is an Arrow-batched pandas UDF."""
