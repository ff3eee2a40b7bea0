"""Approximate analytics over postings using sketches and sampling."""
