"""Customer, location, recipe, clickstream and order analytics for a meal-kit service, on Spark."""

__version__ = "0.1.0"
