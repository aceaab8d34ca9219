"""Fleet utilisation per vehicle and over time, and encounters between vehicles."""
