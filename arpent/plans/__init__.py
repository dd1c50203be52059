"""Jobs that compose the operators: building, publishing and refreshing the boundaries."""
