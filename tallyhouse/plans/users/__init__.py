"""Sign-up request validation, user registration and user statistics."""
