"""The job as a plan of stages, and named jobs over a folder of tables."""
