"""Jobs that prepare text for training language models: filters, duplicate removal, encoding and packing."""
