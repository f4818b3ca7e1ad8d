"""The study's logic as DataFrame transformations. Publishing the results is left to jobs."""
