"""Generic, domain-independent DataFrame-to-DataFrame operators."""
