"""DataFrame -> DataFrame building blocks used by the batch plans and the streams."""
