"""Tests for the corpus operators. All texts, chats and PII are synthetic."""
