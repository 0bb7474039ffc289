"""DataFrame-to-DataFrame operators shared by batch plans and streaming micro-batches."""
