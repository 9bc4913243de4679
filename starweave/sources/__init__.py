"""Readers for the inputs: order documents, raw JSON, fetched pages, rates, targets."""
