"""DataFrame operators that give exact results and stay parallel under heavy key skew."""
