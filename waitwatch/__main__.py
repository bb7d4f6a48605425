from waitwatch.cli import main

main()
