"""DataFrame-to-DataFrame operators, grouped by domain.

Operators never read the clock and never collect fact tables to the driver; time
windows are relative to an explicit ``as_of``.
"""
