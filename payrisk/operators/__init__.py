"""DataFrame -> DataFrame operators over payments, scores and labels."""
