"""Booking-warehouse models: compositions of the generic operators over the export tables.

Each module holds the DataFrame functions of one layer (staging, dimensions, history,
currency, star schema, marts, KPIs, checks, ingest jobs) and, at the bottom, the job
functions that read the input tables under a root folder and run one model.
"""
