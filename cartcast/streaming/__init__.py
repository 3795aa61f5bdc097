"""Structured Streaming jobs that incrementally update a table as input files arrive.

No job uses a watermark: late rows are always included, so results are independent of arrival
order and batch size. Each job takes `(tables, output, pace)`, stores its table and state under
`output`, and returns the table once all available input has been processed.
"""
