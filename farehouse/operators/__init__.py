"""Generic DataFrame operators: dedup, incremental upsert, type 2 history, as-of lookup,
change detection, trailing-window alerts and data-quality checks.

They take column names as parameters and know nothing about bookings; the models in
``farehouse.plans`` compose them.
"""
