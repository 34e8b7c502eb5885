"""Readers: source tables under fixed schemas, manifests and inline documents."""
