"""The star schema and the batch jobs that build, reload and publish it."""
