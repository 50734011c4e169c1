"""Tests for the corpus operators. All texts, labels, vectors and credentials that they build are synthetic."""
