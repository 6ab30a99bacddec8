"""Models of ratings, ticket sales and audiences.

The predictive jobs train only on events before a season starts and are evaluated on that season.
Each commits its result together with a one-row `<result>_quality` metrics table, which it also logs.
"""
