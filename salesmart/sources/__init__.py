"""salesmart.sources"""
