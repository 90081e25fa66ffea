"""Licence detection by matching digests of canonicalized text, using only native Spark expressions and joins."""
