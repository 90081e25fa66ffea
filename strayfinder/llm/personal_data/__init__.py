"""Detect and mask personal data (PII) using regex patterns and a semi-Markov conditional random field."""
