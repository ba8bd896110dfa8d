"""Tests for the training data operators. All text in these tests is synthetic."""
