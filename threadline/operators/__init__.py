"""DataFrame -> DataFrame operators of the ERP analytics.

Operators never read or write storage and never collect rows to the driver;
jobs in ``threadline.plans`` and ``threadline.streaming`` wrap them with I/O.
"""
