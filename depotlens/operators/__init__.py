"""Catalog, latest, reconcile, dependency, seed, bundle, artifact, audit and change operators."""
