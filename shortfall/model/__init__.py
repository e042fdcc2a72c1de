"""Shortage risk model: MLlib training, persistence, scoring and evaluation."""
