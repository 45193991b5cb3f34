"""estatelens: Spark jobs that turn fetched property-listing pages and landed
JSON batch files into clean, queryable tables."""
