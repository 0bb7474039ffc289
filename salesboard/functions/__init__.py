"""Column-level building blocks: decimals, arrival windows, the halving fold,
sale validity and the JSON, XML and CSV text codecs."""
