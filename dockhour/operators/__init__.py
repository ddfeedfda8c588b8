"""Composable DataFrame transformations for cleaning, enrichment, statistics and sampling."""
