"""Tests for the ordertrail library."""
