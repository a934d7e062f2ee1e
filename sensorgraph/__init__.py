"""Analytics over RDF sensor observations from homes, on Spark DataFrames and Structured Streaming."""
