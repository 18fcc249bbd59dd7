"""Statistical models of spending: peer similarity, clustering, trends, adjusted rates, risk and anomaly detection."""
