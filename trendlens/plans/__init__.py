"""Rankings, insight documents, the report job, the document store and the jobs
that run them over a folder of tables."""
