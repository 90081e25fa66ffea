"""Detectors and preprocessing steps that work on any DataFrame."""
