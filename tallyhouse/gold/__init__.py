"""The twelve gold tables that back the dashboards: spending, debt, behaviour and expense patterns.

Each table has a transformation that builds it from silver data and a refresh job named after it.
"""
