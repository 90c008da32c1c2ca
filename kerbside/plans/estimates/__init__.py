"""Samples and sketches that give approximate results at a fraction of the cost of exact ones."""
