"""Signal fusion on Spark: align readings that arrive at different rates.

Pairs the latest unconsumed readings of several topics per station, gates
the aligned rows with start/close commands, computes a status-dependent
result per row and delivers results to topics, tables and files, on
recorded tables and on live streams.
"""
