"""Debt analytics over the full history: expense shares, balances, aging and the debt graph."""
