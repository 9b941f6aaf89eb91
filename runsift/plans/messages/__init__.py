"""Decoding and audits of the message feed."""
