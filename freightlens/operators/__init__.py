"""DataFrame operators: reports, rankings, row transforms, joins, sketches and merges."""
