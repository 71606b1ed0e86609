from lakedock.cli import main

main()
