"""DataFrame -> DataFrame operators: cleaning, sales, customers, traffic, fulfilment,
exports, uploaded lines, slices, insights and reconciliation checks."""
