"""DataFrame operators: decoding, aggregates, time-band joins, running totals."""
