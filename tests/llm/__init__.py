"""Tests for the corpus operators. All texts, conversations, pages and archives they build are synthetic."""
