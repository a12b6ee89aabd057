"""Jobs that read the inputs, apply the operators and write the output tables."""
