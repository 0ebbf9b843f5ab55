"""Column-expression building blocks: the Avro binary codec and message framing."""
