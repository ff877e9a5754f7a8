"""Reading corpora and tokenizer models; writing models."""
