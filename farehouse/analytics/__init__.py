"""Reports on fares, routes, offers, carriers and the flight network.

Each function takes silver rows, or the feed when it needs values that silver does not preserve.
Strings are compared without normalization. Quotes are aggregated before windowing, so a window
partition holds at most one row per calendar day, carrier or price, regardless of key skew.
"""
