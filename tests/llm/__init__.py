"""Tests for the text preprocessing package."""
