"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes."""
