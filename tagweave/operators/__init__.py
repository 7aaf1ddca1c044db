"""DataFrame -> DataFrame building blocks of the tag and audience jobs."""
