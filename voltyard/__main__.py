from voltyard.cli import main

main()
