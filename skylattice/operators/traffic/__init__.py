"""Traffic statistics by route, airport, month and week.

Every record counts as a flight, including duplicates and cancellations, and null keys form their
own group. Operators that take ``weight`` also accept pre-aggregated input, where ``weight`` names
the column holding each row's flight count.
"""
